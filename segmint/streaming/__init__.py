"""Streaming versions of the reward, claim and spend jobs."""
