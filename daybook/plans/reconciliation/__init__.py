"""Reconcile the firm's book against broker reports and explain the breaks."""
