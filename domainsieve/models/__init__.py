"""Machine learning counterparts of the hand-written rules and grades."""
