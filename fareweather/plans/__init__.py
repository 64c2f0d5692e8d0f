"""End-to-end jobs (``jobs``) and named queries over a folder of input tables (``queries``)."""
