"""Business reports on customers, policies and premium payments."""
