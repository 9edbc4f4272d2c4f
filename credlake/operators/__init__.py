"""DataFrame -> DataFrame operators shared by the registry jobs."""
