"""Resumable flows that orchestrate the jobs end to end."""
