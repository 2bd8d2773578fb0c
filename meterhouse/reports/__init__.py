"""Business reports on revenue, demand, routes and the fleet."""
