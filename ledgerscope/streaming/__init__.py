"""Structured Streaming jobs over export deliveries.

Stage one (:mod:`ledgerscope.streaming.clean`) cleans delivered ledger lines
and appends each new clean row exactly once to a stored clean table.  The
stage-two jobs read that table as a stream, so every clean row reaches them
exactly once, and keep monthly totals, account tie-outs, duplicate-payment
alerts and the exception feed current.  Every query checkpoints its progress
and state under a folder the caller names, so a stopped job restarts without
lost or doubled rows.
"""
