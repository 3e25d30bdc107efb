"""Reusable DataFrame operators (batch; streaming forms live in ``tidepool.streaming``)."""
