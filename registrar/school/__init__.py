"""Jobs over the student-records tables."""
