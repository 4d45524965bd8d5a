"""What jobs need from their surroundings: a session, a file system and shared scratch space."""
