"""Incremental jobs that apply late-arriving and corrected data to stored tables without a full rebuild."""
