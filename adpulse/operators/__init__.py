"""DataFrame -> DataFrame operators of the tracking jobs."""
