"""Named jobs: each takes a session and the folder holding the stored tables
and returns the job's result as a DataFrame (writing its tables on the way
where the job persists something)."""
