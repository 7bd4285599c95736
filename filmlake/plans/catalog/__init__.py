"""Film catalogue jobs: loading, film cards, search and key maintenance."""
