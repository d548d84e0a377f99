"""End-to-end workflows and the text reports they write."""
