"""Runnable jobs that read inputs, apply the operators and publish tables under a target directory."""
