"""Dashboard panels for the network operations centre."""
