"""The final policy table and the end-to-end pipelines that build it from the feeds."""
