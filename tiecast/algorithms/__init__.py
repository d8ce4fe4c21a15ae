"""Graph algorithms, mostly iterative, that go beyond two-hop neighborhoods."""
