"""DataFrame transformations shared by the plans, jobs and streams."""
