"""Composed jobs: dashboard reports, per-request serving, load pipeline, rollup, quality."""
