"""Plans: named entry points and jobs that chain operators over the landing tables."""
