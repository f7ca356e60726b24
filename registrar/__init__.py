"""registrar: school-records and order-entry data jobs on Spark.

The package turns a college's raw student-records tables (positions, staff,
courses, clubs, payment types, students, registrations, payments, club
memberships), its queue of student requests, its feed of balance changes and an
order-entry shop's unnormalized order forms into validated tables, reports,
bulk change jobs and rule checks.  Everything is expressed with DataFrames so
Catalyst and AQE plan the work; nothing passes whole through the driver.

Layout:

* ``sources``    declared schemas, readers and writers
* ``functions``  column expressions for text, pattern and date semantics
* ``operators``  reusable relational building blocks (ties, dense ids,
                 null-aware membership, change sets, rule evaluation)
* ``school``     loading, validation, reports, views, table changes,
                 bulk workflows and rules for the student-records tables
* ``orders``     normalization of order forms
* ``streaming``  Structured Streaming versions of the change rules
* ``plans``      one job function per named query, ``f(spark, path)``
"""

__version__ = "0.1.0"
