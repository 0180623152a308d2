"""The sensor streams run end to end over a raw record table."""
