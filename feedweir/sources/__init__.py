"""Where data comes from and goes to: tables, endpoints, landing folders, databases and outputs."""
