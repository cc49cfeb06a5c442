"""Join and aggregation plans shared by the report jobs."""
