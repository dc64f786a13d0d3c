"""Query plans: one function per job, each taking a session and the table folder."""
