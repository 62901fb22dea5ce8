"""DataFrame -> DataFrame operators reused across plans."""
