"""Reports and analyses by subject. Each takes a session and a source and returns a DataFrame."""
