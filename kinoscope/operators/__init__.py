"""DataFrame -> DataFrame operators of the catalog and list-update jobs."""
