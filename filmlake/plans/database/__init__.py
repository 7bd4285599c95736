"""The database as a whole: creating it, offering it to SQL users, and running all loads in order."""
