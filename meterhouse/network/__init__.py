"""Graph analytics with zones as nodes and routes as edges."""
