"""End-to-end plans: the batch ELT, the message ELT and their maintenance jobs."""
