"""Structured Streaming jobs that incrementally update tables as files arrive in a landing zone.

On restart, Spark replays the uncommitted micro-batch with the same batch ID. Every sink in this
package is idempotent, so no rows are lost or duplicated. No job uses a watermark, because data
can arrive more than a year late and must not be dropped.
"""
