"""Jobs over a folder of tables: one function per report, plus load and merge jobs."""
