"""Batch jobs that process monthly data through the lake layers."""
