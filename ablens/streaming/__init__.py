"""Structured Streaming jobs that keep tables up to date during a campaign.

Records can be resent days later and none may be dropped, so no job sets a watermark. State is
therefore retained for the lifetime of the checkpoint: use a separate directory for each campaign.
"""
