"""The replication job: read a change window, write it to the lake, then commit the watermark."""
