"""Business rules for companies, bars and articles, shared by loads, reports and streams."""
