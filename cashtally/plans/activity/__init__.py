"""Request log analyses: card limits, failures, linked agents, samples and estimates."""
