"""Vehicle ownership, registration and cover history."""
