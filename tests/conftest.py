"""Fixtures shared by all tests."""

from tests.fixtures import data_dirs, folder, job_pool, session_with, spark

__all__ = ["data_dirs", "folder", "job_pool", "session_with", "spark"]
