"""End-to-end jobs and named reports, each a function of a session and a folder of tables."""
