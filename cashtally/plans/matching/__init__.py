"""Match bank rows to requests by reference, falling back to card, amount and time."""
