"""End-to-end warehouse pipelines: the nightly build, partial builds and publishing to the catalog."""
