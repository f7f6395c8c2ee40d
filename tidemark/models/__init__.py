"""Predictive models trained on the change log to help size and schedule replication."""
