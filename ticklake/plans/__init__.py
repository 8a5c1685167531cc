"""End-to-end batch jobs and the (spark, folder) job catalogue."""
