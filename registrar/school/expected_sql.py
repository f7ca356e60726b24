"""DuckDB SQL that states what the constraint reports return over the raw tables.

Each constant is written directly from the rule it checks, independently of
the rule tables in :mod:`registrar.school.constraints`, so the tests can hold
the Spark jobs against a second statement of the same rules.  The tables are
DuckDB views under their own names.  Row keys follow one format: key values
as text joined by ``|``, code values (course_id, semester, club_id) trimmed
and upper-cased, a null shown as empty text.
"""

# Every school table with its row_key column added.
_KEYED = """
WITH staff_position_k AS (SELECT *, coalesce(CAST(position_id AS VARCHAR), '') AS row_key FROM staff_position),
     payment_type_k AS (SELECT *, coalesce(CAST(payment_type_id AS VARCHAR), '') AS row_key FROM payment_type),
     club_k AS (SELECT *, coalesce(upper(trim(club_id)), '') AS row_key FROM club),
     staff_k AS (SELECT *, coalesce(CAST(staff_id AS VARCHAR), '') AS row_key FROM staff),
     course_k AS (SELECT *, coalesce(upper(trim(course_id)), '') AS row_key FROM course),
     student_k AS (SELECT *, coalesce(CAST(student_id AS VARCHAR), '') AS row_key FROM student),
     registration_k AS (SELECT *, coalesce(CAST(student_id AS VARCHAR), '') || '|' || coalesce(upper(trim(course_id)), '')
                                  || '|' || coalesce(upper(trim(semester)), '') AS row_key FROM registration),
     payment_k AS (SELECT *, coalesce(CAST(payment_id AS VARCHAR), '') AS row_key FROM payment),
     club_membership_k AS (SELECT *, coalesce(CAST(student_id AS VARCHAR), '') || '|'
                                     || coalesce(upper(trim(club_id)), '') AS row_key FROM club_membership)
"""

STAFF_RELEASED_BEFORE_HIRE_SQL = _KEYED + """
SELECT DISTINCT 'staff' AS table_name, 'released_after_hired' AS rule, row_key
FROM staff_k WHERE date_released <= date_hired
"""

STUDENTS_UNDER_SIXTEEN_SQL = _KEYED + """
SELECT DISTINCT 'student' AS table_name, 'min_age' AS rule, row_key
FROM student_k WHERE birthdate > TIMESTAMP '2010-09-01 00:00:00'
"""

MISSING_REQUIRED_VALUES_SQL = _KEYED + """
SELECT DISTINCT table_name, rule, row_key FROM (
  SELECT 'staff_position' AS table_name, 'not_null:position_description' AS rule, row_key
    FROM staff_position_k WHERE position_description IS NULL
  UNION ALL SELECT 'club', 'not_null:club_name', row_key FROM club_k WHERE club_name IS NULL
  UNION ALL SELECT 'staff', 'not_null:first_name', row_key FROM staff_k WHERE first_name IS NULL
  UNION ALL SELECT 'staff', 'not_null:last_name', row_key FROM staff_k WHERE last_name IS NULL
  UNION ALL SELECT 'staff', 'not_null:date_hired', row_key FROM staff_k WHERE date_hired IS NULL
  UNION ALL SELECT 'staff', 'not_null:position_id', row_key FROM staff_k WHERE position_id IS NULL
  UNION ALL SELECT 'course', 'not_null:course_name', row_key FROM course_k WHERE course_name IS NULL
  UNION ALL SELECT 'course', 'not_null:course_hours', row_key FROM course_k WHERE course_hours IS NULL
  UNION ALL SELECT 'course', 'not_null:course_cost', row_key FROM course_k WHERE course_cost IS NULL
  UNION ALL SELECT 'student', 'not_null:first_name', row_key FROM student_k WHERE first_name IS NULL
  UNION ALL SELECT 'student', 'not_null:last_name', row_key FROM student_k WHERE last_name IS NULL
  UNION ALL SELECT 'student', 'not_null:gender', row_key FROM student_k WHERE gender IS NULL
  UNION ALL SELECT 'student', 'not_null:birthdate', row_key FROM student_k WHERE birthdate IS NULL
  UNION ALL SELECT 'registration', 'not_null:student_id', row_key FROM registration_k WHERE student_id IS NULL
  UNION ALL SELECT 'registration', 'not_null:course_id', row_key FROM registration_k WHERE course_id IS NULL
  UNION ALL SELECT 'registration', 'not_null:semester', row_key FROM registration_k WHERE semester IS NULL
  UNION ALL SELECT 'payment', 'not_null:payment_date', row_key FROM payment_k WHERE payment_date IS NULL
  UNION ALL SELECT 'payment', 'not_null:amount', row_key FROM payment_k WHERE amount IS NULL
  UNION ALL SELECT 'payment', 'not_null:payment_type_id', row_key FROM payment_k WHERE payment_type_id IS NULL
  UNION ALL SELECT 'payment', 'not_null:student_id', row_key FROM payment_k WHERE student_id IS NULL
  UNION ALL SELECT 'club_membership', 'not_null:student_id', row_key FROM club_membership_k WHERE student_id IS NULL
  UNION ALL SELECT 'club_membership', 'not_null:club_id', row_key FROM club_membership_k WHERE club_id IS NULL)
"""

OVERLONG_TEXT_SQL = _KEYED + """
SELECT DISTINCT table_name, rule, row_key FROM (
  SELECT 'staff_position' AS table_name, 'length:position_description' AS rule, row_key
    FROM staff_position_k WHERE length(position_description) > 50
  UNION ALL SELECT 'payment_type', 'length:payment_type_description', row_key FROM payment_type_k
    WHERE length(payment_type_description) > 40
  UNION ALL SELECT 'club', 'length:club_id', row_key FROM club_k WHERE length(club_id) > 10
  UNION ALL SELECT 'club', 'length:club_name', row_key FROM club_k WHERE length(club_name) > 50
  UNION ALL SELECT 'staff', 'length:first_name', row_key FROM staff_k WHERE length(first_name) > 25
  UNION ALL SELECT 'staff', 'length:last_name', row_key FROM staff_k WHERE length(last_name) > 35
  UNION ALL SELECT 'staff', 'length:login_id', row_key FROM staff_k WHERE length(login_id) > 30
  UNION ALL SELECT 'course', 'length:course_id', row_key FROM course_k WHERE length(course_id) > 7
  UNION ALL SELECT 'course', 'length:course_name', row_key FROM course_k WHERE length(course_name) > 40
  UNION ALL SELECT 'student', 'length:first_name', row_key FROM student_k WHERE length(first_name) > 25
  UNION ALL SELECT 'student', 'length:last_name', row_key FROM student_k WHERE length(last_name) > 35
  UNION ALL SELECT 'student', 'length:gender', row_key FROM student_k WHERE length(gender) > 1
  UNION ALL SELECT 'student', 'length:street_address', row_key FROM student_k WHERE length(street_address) > 35
  UNION ALL SELECT 'student', 'length:city', row_key FROM student_k WHERE length(city) > 30
  UNION ALL SELECT 'student', 'length:province', row_key FROM student_k WHERE length(province) > 2
  UNION ALL SELECT 'student', 'length:postal_code', row_key FROM student_k WHERE length(postal_code) > 6
  UNION ALL SELECT 'registration', 'length:semester', row_key FROM registration_k WHERE length(semester) > 5
  UNION ALL SELECT 'registration', 'length:withdraw_yn', row_key FROM registration_k WHERE length(withdraw_yn) > 1)
"""

OUT_OF_DOMAIN_VALUES_SQL = _KEYED + """
SELECT DISTINCT table_name, rule, row_key FROM (
  SELECT 'student' AS table_name, 'domain:gender' AS rule, row_key FROM student_k
    WHERE gender IS NOT NULL AND upper(trim(gender)) NOT IN ('M', 'F')
  UNION ALL SELECT 'student', 'domain:balance_owing', row_key FROM student_k WHERE balance_owing < 0
  UNION ALL SELECT 'course', 'domain:course_hours', row_key FROM course_k WHERE course_hours <= 0
  UNION ALL SELECT 'course', 'domain:max_students', row_key FROM course_k WHERE max_students < 0
  UNION ALL SELECT 'course', 'domain:course_cost', row_key FROM course_k WHERE course_cost < 0
  UNION ALL SELECT 'registration', 'domain:mark', row_key FROM registration_k WHERE mark < 0 OR mark > 100
  UNION ALL SELECT 'registration', 'domain:withdraw_yn', row_key FROM registration_k
    WHERE withdraw_yn IS NOT NULL AND upper(trim(withdraw_yn)) NOT IN ('N', 'Y')
  UNION ALL SELECT 'payment', 'domain:amount', row_key FROM payment_k WHERE amount < 0)
"""

BAD_PRIMARY_KEYS_SQL = _KEYED + """
SELECT table_name, 'primary_key' AS rule, row_key FROM (
  SELECT 'staff_position' AS table_name, row_key, bool_or(position_id IS NULL) AS has_null, count(*) AS n
    FROM (SELECT DISTINCT * FROM staff_position_k) GROUP BY row_key
  UNION ALL SELECT 'payment_type', row_key, bool_or(payment_type_id IS NULL), count(*)
    FROM (SELECT DISTINCT * FROM payment_type_k) GROUP BY row_key
  UNION ALL SELECT 'club', row_key, bool_or(club_id IS NULL), count(*) FROM (SELECT DISTINCT * FROM club_k) GROUP BY row_key
  UNION ALL SELECT 'staff', row_key, bool_or(staff_id IS NULL), count(*) FROM (SELECT DISTINCT * FROM staff_k) GROUP BY row_key
  UNION ALL SELECT 'course', row_key, bool_or(course_id IS NULL), count(*) FROM (SELECT DISTINCT * FROM course_k) GROUP BY row_key
  UNION ALL SELECT 'student', row_key, bool_or(student_id IS NULL), count(*)
    FROM (SELECT DISTINCT * FROM student_k) GROUP BY row_key
  UNION ALL SELECT 'registration', row_key, bool_or(student_id IS NULL OR course_id IS NULL OR semester IS NULL), count(*)
    FROM (SELECT DISTINCT * FROM registration_k) GROUP BY row_key
  UNION ALL SELECT 'payment', row_key, bool_or(payment_id IS NULL), count(*)
    FROM (SELECT DISTINCT * FROM payment_k) GROUP BY row_key
  UNION ALL SELECT 'club_membership', row_key, bool_or(student_id IS NULL OR club_id IS NULL), count(*)
    FROM (SELECT DISTINCT * FROM club_membership_k) GROUP BY row_key)
WHERE n > 1 OR has_null
"""

ORPHAN_REFERENCES_SQL = _KEYED + """
SELECT DISTINCT table_name, rule, row_key FROM (
  SELECT 'staff' AS table_name, 'foreign_key:position_id' AS rule, row_key FROM staff_k c
    WHERE position_id IS NOT NULL AND position_id NOT IN (SELECT position_id FROM staff_position WHERE position_id IS NOT NULL)
  UNION ALL SELECT 'registration', 'foreign_key:student_id', row_key FROM registration_k
    WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM student WHERE student_id IS NOT NULL)
  UNION ALL SELECT 'registration', 'foreign_key:course_id', row_key FROM registration_k
    WHERE course_id IS NOT NULL
      AND upper(trim(course_id)) NOT IN (SELECT upper(trim(course_id)) FROM course WHERE course_id IS NOT NULL)
  UNION ALL SELECT 'registration', 'foreign_key:staff_id', row_key FROM registration_k
    WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL)
  UNION ALL SELECT 'payment', 'foreign_key:payment_type_id', row_key FROM payment_k
    WHERE payment_type_id IS NOT NULL
      AND payment_type_id NOT IN (SELECT payment_type_id FROM payment_type WHERE payment_type_id IS NOT NULL)
  UNION ALL SELECT 'payment', 'foreign_key:student_id', row_key FROM payment_k
    WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM student WHERE student_id IS NOT NULL)
  UNION ALL SELECT 'club_membership', 'foreign_key:student_id', row_key FROM club_membership_k
    WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM student WHERE student_id IS NOT NULL)
  UNION ALL SELECT 'club_membership', 'foreign_key:club_id', row_key FROM club_membership_k
    WHERE club_id IS NOT NULL
      AND upper(trim(club_id)) NOT IN (SELECT upper(trim(club_id)) FROM club WHERE club_id IS NOT NULL))
"""
