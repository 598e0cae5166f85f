"""Structured Streaming jobs: continuous loading of application files, a streaming
staging profile, and the default feed merged into current records per loan."""
