"""DataFrame -> DataFrame operators: staging, marts, reports, quality and history."""
