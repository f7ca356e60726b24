"""Reports over the loaded student-records tables.

Every function takes the loaded tables (see
:func:`registrar.school.load.loaded_tables`) and parameters, and returns a
lazy DataFrame.  A bad argument raises ``ValueError`` before anything runs.
Text parameters are compared the way the records' database compares text:
ignoring case, and trailing blanks where stated.

Scale notes: aggregates run before joins to the (smaller) dimension tables,
so the fact tables shuffle only partial aggregates; "ties at the top" are an
equi-join with a one-row or one-row-per-group aggregate, never a window over
the whole table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame

from registrar.functions.dates import AS_OF
from registrar.functions.text import THREE_LETTERS_MASK
from registrar.operators.relational import skip_rows
from registrar.operators.sql import decimal_arg, query, require
from registrar.school.constraints import SCHOOL_RULES
from registrar.sources.schemas import SCHOOL_TABLES

Tables = Mapping[str, DataFrame]

MEAN_MARK = "CAST(sum(mark) AS DOUBLE) / nullif(count(mark), 0)"


def course_mark_summary(t: Tables) -> DataFrame:
    """Per course with registrations: counts, and mean, lowest and highest mark."""
    return query(t, f"""
        SELECT course_id, count(*) AS registrations, count(mark) AS graded,
               {MEAN_MARK} AS average_mark, min(mark) AS lowest_mark, max(mark) AS highest_mark
        FROM {{registration}} GROUP BY course_id""")


def payment_summary(t: Tables) -> DataFrame:
    """One row: count, exact total, extremes and mean of all payments."""
    return query(t, """
        SELECT count(*) AS payments, CAST(sum(amount) AS DECIMAL(16,2)) AS total_amount,
               min(amount) AS smallest, max(amount) AS largest,
               CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS average_amount
        FROM {payment}""")


def payment_totals_by_type(t: Tables) -> DataFrame:
    """Number and exact sum of payments per payment type that has payments."""
    return query(t, """
        SELECT a.payment_type_id, pt.payment_type_description, a.payments, a.total_amount
        FROM (SELECT payment_type_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(16,2)) AS total_amount
              FROM {payment} GROUP BY payment_type_id) a
        JOIN {payment_type} pt ON a.payment_type_id = pt.payment_type_id""")


def payments_by_type_name(t: Tables, description: str = "coin") -> DataFrame:
    """Payments whose type's description equals ``description``, ignoring case and trailing blanks."""
    require(description is not None, "description must not be null")
    return query(t, """
        SELECT p.payment_id, p.student_id, p.payment_date, p.amount
        FROM {payment} p LEFT SEMI JOIN
             (SELECT payment_type_id FROM {payment_type}
              WHERE lower(rtrim(payment_type_description)) = lower(rtrim(:description))) pt
        ON p.payment_type_id = pt.payment_type_id""", {"description": description})


def top_average_students(t: Tables) -> DataFrame:
    """Students tied for the highest mean mark; students without marks are ignored."""
    return query(t, f"""
        WITH m AS (SELECT student_id, {MEAN_MARK} AS average_mark, sum(mark) / count(mark) AS exact_mean
                   FROM {{registration}} WHERE mark IS NOT NULL GROUP BY student_id)
        SELECT s.student_id, s.first_name, s.last_name, m.average_mark
        FROM m JOIN (SELECT max(exact_mean) AS top FROM m) x ON m.exact_mean = x.top
        JOIN {{student}} s ON s.student_id = m.student_id""")


def largest_class_per_semester(t: Tables) -> DataFrame:
    """Per semester, the classes with the most registration rows, keeping ties."""
    return query(t, """
        WITH c AS (SELECT semester, course_id, count(*) AS students FROM {registration} GROUP BY semester, course_id)
        SELECT c.semester, c.course_id, c.students
        FROM c JOIN (SELECT semester, max(students) AS students FROM c GROUP BY semester) m
        ON c.semester = m.semester AND c.students = m.students""")


def most_affordable_courses(t: Tables) -> DataFrame:
    """Courses at the lowest cost, keeping ties."""
    return query(t, """
        SELECT c.course_id, c.course_name, c.course_cost
        FROM {course} c JOIN (SELECT min(course_cost) AS low FROM {course}) m ON c.course_cost = m.low""")


def students_never_paid(t: Tables) -> DataFrame:
    """Students with no payment."""
    return query(t, """
        SELECT s.student_id, s.first_name, s.last_name
        FROM {student} s LEFT ANTI JOIN {payment} p ON s.student_id = p.student_id""")


def staff_never_taught(t: Tables) -> DataFrame:
    """Staff who never appear as instructor on a registration."""
    return query(t, """
        SELECT s.staff_id, s.first_name, s.last_name
        FROM {staff} s LEFT ANTI JOIN
             (SELECT DISTINCT staff_id FROM {registration} WHERE staff_id IS NOT NULL) r
        ON s.staff_id = r.staff_id""")


def staff_not_in_teaching_list(t: Tables) -> DataFrame:
    """``staff_id NOT IN (instructors)`` with three-valued logic.

    One registration without an instructor makes every membership test unknown,
    so the result is empty.  Written as an anti join plus an existence test so
    the plan never needs a nested-loop null-aware join.
    """
    return query(t, """
        SELECT s.staff_id, s.first_name, s.last_name
        FROM {staff} s LEFT ANTI JOIN
             (SELECT DISTINCT staff_id FROM {registration} WHERE staff_id IS NOT NULL) r
        ON s.staff_id = r.staff_id
        WHERE s.staff_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM {registration} WHERE staff_id IS NULL)""")


def marks_of_city_students(t: Tables, city: str = "Larkvale") -> DataFrame:
    """Graded registrations of students whose city equals ``city`` ignoring case and surrounding blanks."""
    require(city is not None, "city must not be null")
    return query(t, """
        SELECT r.student_id, r.course_id, r.semester, r.mark
        FROM {registration} r LEFT SEMI JOIN
             (SELECT student_id FROM {student} WHERE lower(trim(city)) = lower(trim(:city))) s
        ON r.student_id = s.student_id
        WHERE r.mark IS NOT NULL""", {"city": city})


def birthdays_this_month(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Students born in the calendar month of ``as_of``, with their age in whole years then."""
    return query(t, """
        WITH s AS (SELECT student_id, first_name, last_name, birthdate,
                          year(CAST(:as_of AS TIMESTAMP_NTZ)) - year(birthdate) AS n
                   FROM {student} WHERE month(birthdate) = month(CAST(:as_of AS TIMESTAMP_NTZ)))
        SELECT student_id, first_name, last_name, birthdate,
               CAST(CASE WHEN timestampadd(YEAR, n, birthdate) > CAST(:as_of AS TIMESTAMP_NTZ) THEN n - 1 ELSE n END
                    AS INT) AS age
        FROM s""", {"as_of": as_of})


def staff_days_employed(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Calendar-day boundaries from hire to release, or to ``as_of`` while employed."""
    return query(t, """
        SELECT staff_id,
               CAST(datediff(to_date(coalesce(date_released, CAST(:as_of AS TIMESTAMP_NTZ))), to_date(date_hired))
                    AS INT) AS days
        FROM {staff}""", {"as_of": as_of})


def students_by_birth_month(t: Tables) -> DataFrame:
    """Students born in each calendar month, with the full English month name."""
    return query(t, """
        SELECT date_format(make_date(2000, month(birthdate), 1), 'MMMM') AS month_name,
               month(birthdate) AS month_number, count(*) AS students
        FROM {student} WHERE birthdate IS NOT NULL GROUP BY month(birthdate)""")


def payments_by_week(t: Tables) -> DataFrame:
    """Payment counts and exact totals per year and Sunday-started week number."""
    return query(t, """
        SELECT year, week, count(*) AS payments, CAST(sum(amount) AS DECIMAL(16,2)) AS total_amount
        FROM (SELECT year(payment_date) AS year,
                     CAST(floor((dayofyear(payment_date) + dayofweek(trunc(payment_date, 'year')) - 2) / 7) + 1
                          AS INT) AS week,
                     amount
              FROM {payment}) GROUP BY year, week""")


def name_patterns(t: Tables) -> DataFrame:
    """Palindromic first names, three-character first names and three-letter last names, in one scan."""
    return query(t, """
        SELECT student_id, pattern FROM (
          SELECT student_id, explode(array_compact(array(
            CASE WHEN char_length(rtrim(first_name)) >= 2
                      AND lower(rtrim(first_name)) = reverse(lower(rtrim(first_name))) THEN 'palindrome' END,
            CASE WHEN char_length(rtrim(first_name)) = 3 THEN 'short_first' END,
            CASE WHEN last_name RLIKE :three_letters THEN 'three_letter_last' END))) AS pattern
          FROM {student})""", {"three_letters": THREE_LETTERS_MASK})


def course_offerings(t: Tables) -> DataFrame:
    """Per course: year of study, registrations and distinct semesters it ran in (0 when none)."""
    return query(t, """
        SELECT c.course_id, c.course_name, try_cast(substring(c.course_id, 5, 1) AS INT) AS year_of_study,
               coalesce(a.registrations, 0) AS registrations, coalesce(a.semesters_offered, 0) AS semesters_offered
        FROM {course} c LEFT JOIN
             (SELECT course_id, count(*) AS registrations, count(DISTINCT semester) AS semesters_offered
              FROM {registration} GROUP BY course_id) a
        ON c.course_id = a.course_id""")


def approx_students_per_course(t: Tables, relative_error: float = 0.02) -> DataFrame:
    """Approximate distinct students per course and semester (HyperLogLog++ sketches).

    Sketches merge map-side, so a very popular course costs no more shuffle than
    any other and no set of student ids is ever gathered.  A relative error of
    0.02 keeps about 99% of estimates within 5% with a sketch of 4096 registers;
    0.01 would quadruple every group's partial buffer, and so the shuffle.
    The rows are first put in ranges by class and student, so a task holds the
    sketches of its own few classes instead of one of every class there is.
    """
    ranges = t["registration"].select("course_id", "semester", "student_id").repartitionByRange("course_id", "semester", "student_id")
    return query({"registration": ranges}, f"""
        SELECT course_id, semester, approx_count_distinct(student_id, {float(relative_error)}) AS approx_students
        FROM {{registration}} GROUP BY course_id, semester""")


def approx_mark_quartiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the non-null marks per course (mergeable quantile sketches)."""
    return query(t, f"""
        SELECT course_id, graded, q[0] AS q1, q[1] AS median, q[2] AS q3 FROM (
          SELECT course_id, count(*) AS graded,
                 percentile_approx(mark, array(0.25, 0.5, 0.75), {int(accuracy)}) AS q
          FROM {{registration}} WHERE mark IS NOT NULL GROUP BY course_id)""")


def club_sizes(t: Tables) -> DataFrame:
    """Distinct members of every club, 0 for empty clubs."""
    return query(t, """
        SELECT c.club_id, c.club_name, coalesce(m.members, 0) AS members
        FROM {club} c LEFT JOIN
             (SELECT club_id, count(DISTINCT student_id) AS members FROM {club_membership} GROUP BY club_id) m
        ON c.club_id = m.club_id""")


def position_staff_counts(t: Tables) -> DataFrame:
    """Staff (current or released) in every position, 0 for vacant positions."""
    return query(t, """
        SELECT p.position_id, p.position_description, coalesce(s.staff_count, 0) AS staff_count
        FROM {staff_position} p LEFT JOIN
             (SELECT position_id, count(*) AS staff_count FROM {staff} GROUP BY position_id) s
        ON p.position_id = s.position_id""")


def second_year_teaching_by_position(t: Tables) -> DataFrame:
    """Per position and staff member, the distinct second-year courses taught, keeping empty ones.

    The second-year filter is applied to registrations before the outer joins,
    so staff who taught only other years still appear with a null course.
    """
    return query(t, """
        SELECT p.position_description, s.staff_id, s.first_name, s.last_name, y.course_id
        FROM {staff_position} p
        LEFT JOIN {staff} s ON s.position_id = p.position_id
        LEFT JOIN (SELECT DISTINCT staff_id, course_id FROM {registration}
                   WHERE substring(course_id, 5, 1) = '2' AND staff_id IS NOT NULL) y
        ON y.staff_id = s.staff_id""")


def report_honor_courses(t: Tables, threshold: float = 80) -> DataFrame:
    """Courses whose mean non-null mark over all registrations is strictly above ``threshold``."""
    require(threshold is not None, "threshold must not be null")
    return query(t, f"""
        SELECT c.course_id, c.course_name, a.average_mark
        FROM (SELECT course_id, {MEAN_MARK} AS average_mark, sum(mark) AS total, count(mark) AS graded
              FROM {{registration}} GROUP BY course_id) a
        JOIN {{course}} c ON c.course_id = a.course_id
        WHERE a.graded > 0 AND a.total > :threshold * a.graded""", {"threshold": decimal_arg(threshold)})


def report_honor_courses_term(t: Tables, semester: str = "2024S", threshold: float = 80) -> DataFrame:
    """Courses whose mean non-null mark within one semester is strictly above ``threshold``.

    The semester filter is on a partition-friendly column and is pushed to the
    scan; the aggregate runs before the join to the course table.
    """
    require(semester is not None, "semester must not be null")
    require(threshold is not None, "threshold must not be null")
    return query(t, f"""
        SELECT c.course_id, c.course_name, a.average_mark
        FROM (SELECT course_id, {MEAN_MARK} AS average_mark, sum(mark) AS total, count(mark) AS graded
              FROM {{registration}} WHERE semester = upper(trim(:semester)) GROUP BY course_id) a
        JOIN {{course}} c ON c.course_id = a.course_id
        WHERE a.graded > 0 AND a.total > :threshold * a.graded""",
                 {"semester": semester, "threshold": decimal_arg(threshold)})


def report_course_calendar(t: Tables) -> DataFrame:
    """Every course with its name and cost."""
    return query(t, "SELECT course_id, course_name, course_cost FROM {course}")


def report_not_in_course(t: Tables, course_id: str = "DATA101") -> DataFrame:
    """Students with no registration in ``course_id`` in any semester or state."""
    require(course_id is not None, "course_id must not be null")
    return query(t, """
        SELECT s.student_id, s.first_name, s.last_name
        FROM {student} s LEFT ANTI JOIN
             (SELECT student_id FROM {registration} WHERE course_id = upper(trim(:course_id))) r
        ON s.student_id = r.student_id""", {"course_id": course_id})


def report_low_enrolment(t: Tables) -> DataFrame:
    """Courses tied for the fewest registrations; a course with none counts 0."""
    return query(t, """
        WITH n AS (SELECT c.course_id, c.course_name, coalesce(a.registrations, 0) AS registrations
                   FROM {course} c LEFT JOIN
                        (SELECT course_id, count(*) AS registrations FROM {registration} GROUP BY course_id) a
                   ON c.course_id = a.course_id)
        SELECT n.course_id, n.course_name, n.registrations
        FROM n JOIN (SELECT min(registrations) AS low FROM n) m ON n.registrations = m.low""")


def report_provinces(t: Tables) -> DataFrame:
    """Distinct provinces of students, null included when some student has none."""
    return query(t, "SELECT DISTINCT province FROM {student}")


def report_payment_types_used(t: Tables, keep_non_payers: bool = False) -> DataFrame:
    """Distinct student names with the payment types they used; optionally one null row per non-payer."""
    require(keep_non_payers is not None, "keep_non_payers must not be null")
    paid = """
        SELECT DISTINCT s.student_id, s.first_name, s.last_name, pt.payment_type_description
        FROM (SELECT DISTINCT student_id, payment_type_id FROM {payment}) p
        JOIN {student} s ON s.student_id = p.student_id
        JOIN {payment_type} pt ON pt.payment_type_id = p.payment_type_id"""
    if not keep_non_payers:
        return query(t, paid)
    return query(t, paid + """
        UNION ALL
        SELECT s.student_id, s.first_name, s.last_name, CAST(NULL AS STRING) AS payment_type_description
        FROM {student} s LEFT ANTI JOIN {payment} p ON s.student_id = p.student_id""")


def report_find_clubs(t: Tables, prefix: str = "AS") -> DataFrame:
    """Clubs whose id starts with ``prefix`` (two characters or more), case ignored, wildcards literal."""
    require(prefix is not None and len(prefix) >= 2, "prefix must have at least two characters")
    return query(t, """
        SELECT club_id, club_name FROM {club} WHERE startswith(lower(club_id), lower(:prefix))""",
                 {"prefix": prefix})


def report_staff_positions(t: Tables) -> DataFrame:
    """Every staff member with a known position and its description."""
    return query(t, """
        SELECT s.staff_id, s.first_name, s.last_name, p.position_description
        FROM {staff} s JOIN {staff_position} p ON s.position_id = p.position_id""")


def report_student_marks(t: Tables, student_id: int = 200900000085) -> DataFrame:
    """The registrations of one student with course names and marks."""
    require(student_id is not None, "student_id must not be null")
    return query(t, """
        SELECT r.course_id, c.course_name, r.semester, r.mark
        FROM {registration} r JOIN {course} c ON c.course_id = r.course_id
        WHERE r.student_id = :student_id""", {"student_id": int(student_id)})


def report_class_list(t: Tables, course_id: str = "DATA101", semester: str = "2024S") -> DataFrame:
    """Course name, student names and marks for one class (a course in a semester)."""
    require(course_id is not None and semester is not None, "course_id and semester must not be null")
    return query(t, """
        SELECT c.course_name, r.student_id, s.first_name, s.last_name, r.mark
        FROM (SELECT student_id, course_id, mark FROM {registration}
              WHERE course_id = upper(trim(:course_id)) AND semester = upper(trim(:semester))) r
        JOIN {course} c ON c.course_id = r.course_id
        JOIN {student} s ON s.student_id = r.student_id""", {"course_id": course_id, "semester": semester})


def report_debtors(t: Tables) -> DataFrame:
    """Students whose balance owing is above zero."""
    return query(t, """
        SELECT student_id, first_name, last_name, balance_owing FROM {student} WHERE balance_owing > 0""")


def report_marks_in_range(t: Tables, lower: float = 70, upper: float = 80) -> DataFrame:
    """Registrations with a mark between validated bounds, inclusive."""
    require(lower is not None and upper is not None, "bounds must not be null")
    require(0 <= lower <= upper <= 100, "bounds must satisfy 0 <= lower <= upper <= 100")
    return query(t, """
        SELECT r.student_id, s.first_name, s.last_name, r.course_id, r.semester, r.mark
        FROM (SELECT * FROM {registration} WHERE mark BETWEEN :lower AND :upper) r
        JOIN {student} s ON s.student_id = r.student_id""",
                 {"lower": decimal_arg(lower), "upper": decimal_arg(upper)})


def report_course_instructors(t: Tables) -> DataFrame:
    """Distinct instructor and course pairs, presented by last name, first name, course."""
    return query(t, """
        SELECT s.staff_id, s.first_name, s.last_name, r.course_id
        FROM (SELECT DISTINCT staff_id, course_id FROM {registration} WHERE staff_id IS NOT NULL) r
        JOIN {staff} s ON s.staff_id = r.staff_id
        ORDER BY s.last_name, s.first_name, r.course_id""")


def report_students_by_surname(t: Tables, prefix: str = "Ta") -> DataFrame:
    """Students whose last name starts with ``prefix``, case ignored, nothing trimmed."""
    require(prefix is not None, "prefix must not be null")
    return query(t, """
        SELECT student_id, first_name, last_name FROM {student}
        WHERE startswith(lower(last_name), lower(:prefix))""", {"prefix": prefix})


def report_find_course(t: Tables, text: str = "geo") -> DataFrame:
    """Courses whose name contains ``text``, case ignored."""
    require(text is not None, "text must not be null")
    return query(t, """
        SELECT course_id, course_name FROM {course} WHERE contains(lower(course_name), lower(:text))""",
                 {"text": text})


def report_top_payment_types(t: Tables) -> DataFrame:
    """Payment types used by the most payments, keeping ties."""
    return query(t, """
        WITH n AS (SELECT payment_type_id, count(*) AS payments FROM {payment} GROUP BY payment_type_id)
        SELECT n.payment_type_id, pt.payment_type_description, n.payments
        FROM n JOIN (SELECT max(payments) AS top FROM n) m ON n.payments = m.top
        JOIN {payment_type} pt ON pt.payment_type_id = n.payment_type_id""")


def report_staff_by_position(t: Tables, description: str = "lecturer") -> DataFrame:
    """Current staff whose position description equals ``description`` ignoring case and trailing blanks."""
    require(description is not None, "description must not be null")
    return query(t, """
        SELECT s.staff_id, s.first_name, s.last_name
        FROM {staff} s JOIN {staff_position} p ON s.position_id = p.position_id
        WHERE s.date_released IS NULL AND lower(rtrim(p.position_description)) = lower(rtrim(:description))""",
                 {"description": description})


def report_staff_by_course(t: Tables, course_prefix: str = "data") -> DataFrame:
    """Current staff who taught a course whose id starts with ``course_prefix``, case ignored."""
    require(course_prefix is not None, "course_prefix must not be null")
    return query(t, """
        SELECT s.staff_id, s.first_name, s.last_name
        FROM {staff} s LEFT SEMI JOIN
             (SELECT staff_id FROM {registration}
              WHERE staff_id IS NOT NULL AND startswith(lower(course_id), lower(:prefix))) r
        ON s.staff_id = r.staff_id
        WHERE s.date_released IS NULL""", {"prefix": course_prefix})


def report_club_members(t: Tables, club_id: str = "ROBOT") -> DataFrame:
    """Distinct members of a club; an unknown club is an error, an empty club gives no rows."""
    require(club_id is not None, "club_id must not be null")
    club = club_id.strip(" ").upper()
    known = query(t, "SELECT 1 FROM {club} WHERE club_id = :club", {"club": club})
    require(not known.isEmpty(), f"unknown club {club_id!r}")
    return query(t, """
        SELECT s.student_id, s.first_name, s.last_name
        FROM {student} s LEFT SEMI JOIN (SELECT student_id FROM {club_membership} WHERE club_id = :club) m
        ON s.student_id = m.student_id""", {"club": club})


def report_active_members(t: Tables, min_clubs: int = 3) -> DataFrame:
    """Students in at least ``min_clubs`` distinct clubs; 0 includes students in none."""
    require(min_clubs is not None and min_clubs >= 0, "min_clubs must be 0 or more")
    return query(t, """
        SELECT s.student_id, s.first_name, s.last_name, coalesce(m.club_count, 0) AS club_count
        FROM {student} s LEFT JOIN
             (SELECT student_id, count(DISTINCT club_id) AS club_count FROM {club_membership} GROUP BY student_id) m
        ON s.student_id = m.student_id
        WHERE coalesce(m.club_count, 0) >= :min_clubs""", {"min_clubs": int(min_clubs)})


def report_students_without_clubs(t: Tables) -> DataFrame:
    """Students who belong to no club."""
    return query(t, """
        SELECT s.student_id, s.first_name, s.last_name
        FROM {student} s LEFT ANTI JOIN {club_membership} m ON s.student_id = m.student_id""")


def report_lookup_student(t: Tables, partial: str = "son") -> DataFrame:
    """Students whose last name contains ``partial``; null, a digit or no match is an error."""
    require(partial is not None, "partial must not be null")
    require(not any(ch.isdigit() for ch in partial), "partial must not contain a digit")
    found = query(t, """
        SELECT student_id, first_name, last_name FROM {student}
        WHERE contains(lower(last_name), lower(:partial))""", {"partial": partial})
    require(not found.isEmpty(), f"no student matches {partial!r}")
    return found


def report_reconcile_counts(t: Tables, expected: Mapping[str, int] | None = None) -> DataFrame:
    """Compare expected row counts with the loaded tables' counts: too_high, too_low or right."""
    expected = dict(expected if expected is not None else DEFAULT_EXPECTED_COUNTS)
    unknown = [n for n in expected if n not in t]
    require(not unknown, f"unknown tables {unknown}")
    require(all(v is not None for v in expected.values()), "expected counts must not be null")
    parts = [
        f"SELECT '{n}' AS table_name, count(*) AS actual_rows, CAST({int(v)} AS BIGINT) AS expected_rows FROM {{{n}}}"
        for n, v in expected.items()
    ]
    return query(t, f"""
        SELECT table_name, actual_rows, expected_rows,
               CASE WHEN expected_rows > actual_rows THEN 'too_high'
                    WHEN expected_rows < actual_rows THEN 'too_low' ELSE 'right' END AS verdict
        FROM ({' UNION ALL '.join(parts)})""")


# Guessed sizes of the lookup tables and one growing table, for the count reconciliation.
DEFAULT_EXPECTED_COUNTS = {"staff_position": 8, "payment_type": 6, "club": 31, "student": 4000}


def view_staff_list(t: Tables) -> DataFrame:
    """Staff full names as one text column; null when either part is null."""
    return query(t, "SELECT staff_id, concat(first_name, ' ', last_name) AS staff_name FROM {staff}")


def view_staff_confidential(t: Tables) -> DataFrame:
    """Staff with their position and hire date."""
    return query(t, """
        SELECT s.staff_id, s.first_name, s.last_name, s.position_id, p.position_description, s.date_hired
        FROM {staff} s JOIN {staff_position} p ON s.position_id = p.position_id""")


def view_staff_experience(t: Tables) -> DataFrame:
    """Which staff taught which courses, once per pair (the deduplicated experience view)."""
    return query(t, """
        SELECT s.staff_id, s.first_name, s.last_name, r.course_id, c.course_name
        FROM (SELECT DISTINCT staff_id, course_id FROM {registration} WHERE staff_id IS NOT NULL) r
        JOIN {staff} s ON s.staff_id = r.staff_id
        JOIN {course} c ON c.course_id = r.course_id""")


def view_student_grades(t: Tables) -> DataFrame:
    """Every registration with student and course names and the mark."""
    return query(t, """
        SELECT r.student_id, s.first_name, s.last_name, r.course_id, c.course_name, r.semester, r.mark
        FROM {registration} r
        JOIN {student} s ON s.student_id = r.student_id
        JOIN {course} c ON c.course_id = r.course_id""")


def student_average_marks(t: Tables) -> DataFrame:
    """Each registered student's mean mark, best first; students with no graded mark come last with null.

    The mean is the decimal average of the non-null marks.  The order is a
    distributed range sort, not a sort in one task.
    """
    return query(t, """
        SELECT student_id, avg(mark) AS average_mark FROM {registration}
        GROUP BY student_id ORDER BY average_mark DESC NULLS LAST, student_id""")


def staff_initials(t: Tables) -> DataFrame:
    """Each staff member's initials (first letters of first and last name, each followed by a dot).

    Sorted by the initials ignoring case, as the records' text compares, then
    by the initials as written and the staff id.
    """
    return query(t, """
        SELECT staff_id, concat(left(first_name, 1), '.', left(last_name, 1), '.') AS initials FROM {staff}
        ORDER BY lower(initials), 2, 1""")


def staff_course_listing(t: Tables, skip: int = 0) -> DataFrame:
    """Staff name and course name of every taught registration, by last name, first name and course name.

    ``skip`` drops that many leading rows of the sorted listing (an offset
    for paging), computed without gathering the listing into one task.
    """
    require(skip >= 0, "skip must be 0 or more")
    listing = query(t, """
        SELECT concat(s.first_name, ' ', s.last_name) AS staff_name, c.course_name,
               s.last_name, s.first_name, r.student_id, r.semester
        FROM {registration} r JOIN {staff} s ON s.staff_id = r.staff_id
        JOIN {course} c ON c.course_id = r.course_id""")
    # Student and semester split the many registrations of a popular course over several tasks.
    return skip_rows(listing, ["last_name", "first_name", "course_name", "student_id", "semester"], int(skip)).select("staff_name", "course_name")


def view_roll_call(t: Tables) -> DataFrame:
    """Every distinct person name with a role, students and staff together."""
    return query(t, """
        SELECT first_name, last_name, 'Student' AS role FROM {student}
        UNION
        SELECT first_name, last_name, 'Staff' AS role FROM {staff}""")


def births_and_hires_in_month(t: Tables, month: int = 10) -> DataFrame:
    """Student births and staff hirings in ``month`` (1-12), tagged, by id descending."""
    require(month is not None and 1 <= month <= 12, "month must be 1 to 12")
    return query(t, """
        SELECT id, kind, event_date FROM (
          SELECT student_id AS id, 'Birth' AS kind, birthdate AS event_date FROM {student}
          WHERE month(birthdate) = :month
          UNION
          SELECT staff_id AS id, 'Hire' AS kind, date_hired AS event_date FROM {staff}
          WHERE month(date_hired) = :month)
        ORDER BY id DESC""", {"month": int(month)})


def actual_vs_planned_enrolment(t: Tables) -> DataFrame:
    """Per course: actual registrations per semester stacked on planned capacity."""
    return query(t, """
        WITH a AS (SELECT course_id, semester, count(*) AS students FROM {registration} GROUP BY course_id, semester)
        SELECT course_id, concat('Actual-', semester) AS kind, students FROM a
        UNION ALL
        SELECT c.course_id, 'Actual' AS kind, CAST(0 AS BIGINT) AS students
        FROM {course} c LEFT ANTI JOIN a ON c.course_id = a.course_id
        UNION ALL
        SELECT course_id, 'Planned' AS kind, CAST(max_students AS BIGINT) AS students FROM {course}""")


def student_name_forms(t: Tables) -> DataFrame:
    """Initials, reversed and listing forms, endings and lengths of every student's trimmed name."""
    return query(t, """
        SELECT student_id, concat(left(f, 1), '.', left(l, 1), '.') AS initials,
               reverse(f) AS reversed_first, reverse(l) AS reversed_last, concat(l, ', ', f) AS listing_name,
               right(l, 3) AS last_three, replace(concat(f, ' ', l), ' ', '_') AS file_name,
               char_length(f) AS first_length, char_length(l) AS last_length
        FROM (SELECT student_id, trim(first_name) AS f, trim(last_name) AS l FROM {student})""")


def daily_payments(t: Tables) -> DataFrame:
    """Payments of every calendar day from the first payment to the last, days without any included."""
    return query(t, """
        WITH paid AS (SELECT CAST(payment_date AS DATE) AS day, count(*) AS payments, sum(amount) AS total
                      FROM {payment} GROUP BY 1),
             days AS (SELECT explode(sequence(low, high)) AS day
                      FROM (SELECT min(day) AS low, max(day) AS high FROM paid) WHERE low IS NOT NULL)
        SELECT d.day AS payment_day, quarter(d.day) AS quarter, date_format(d.day, 'MMMM') AS month_name,
               CAST(floor((dayofyear(d.day) + dayofweek(trunc(d.day, 'year')) - 2) / 7) + 1 AS INT) AS week,
               date_format(d.day, 'EEEE') AS weekday_name, dayofyear(d.day) AS day_of_year,
               coalesce(p.payments, 0) AS payments, CAST(coalesce(p.total, 0) AS DECIMAL(16,2)) AS total_amount
        FROM days d LEFT JOIN paid p ON p.day = d.day""")


def student_transcripts(t: Tables) -> DataFrame:
    """Every registration with its status and final mark, and the student's completed hours and mean mark to date.

    A withdrawn course ('W') shows no mark; a marked one is complete ('C'), any
    other is under way ('E').  The totals cover the completed courses of this and
    all earlier semesters, so courses of one semester share them, and a course
    completed twice counts twice.
    """
    return query(t, """
        WITH r AS (SELECT g.student_id, g.semester, g.course_id, c.course_name, c.course_hours, g.mark,
                          CASE WHEN g.withdraw_yn = 'Y' THEN 'W' WHEN g.mark IS NOT NULL THEN 'C' ELSE 'E' END AS status
                   FROM {registration} g JOIN {course} c ON c.course_id = g.course_id),
             m AS (SELECT *, CASE WHEN status = 'C' THEN mark END AS final_mark,
                          CASE WHEN status = 'C' THEN course_hours END AS hours FROM r)
        SELECT student_id, semester, course_id, course_name, status, final_mark,
               CAST(coalesce(sum(hours) OVER so_far, 0) AS BIGINT) AS hours_to_date,
               CAST(sum(final_mark) OVER so_far AS DOUBLE) / nullif(count(final_mark) OVER so_far, 0) AS mean_to_date
        FROM m WINDOW so_far AS (PARTITION BY student_id ORDER BY semester RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""")


def month_end_balances(balance_changes: DataFrame) -> DataFrame:
    """What every student owed at the end of each month, from the first change of the student to the last month of the feed.

    The last change of a month holds until the month before the next one with a
    change, so only months with changes are sorted, one row each.
    """
    return query({"b": balance_changes}, """
        WITH m AS (SELECT student_id, trunc(CAST(changed_at AS DATE), 'MM') AS month,
                          max(struct(changed_at, change_id, new_balance)).new_balance AS balance
                   FROM {b} GROUP BY 1, 2),
             u AS (SELECT *, lead(month) OVER (PARTITION BY student_id ORDER BY month) AS next_month FROM m),
             e AS (SELECT student_id, balance, explode(sequence(
                            month, coalesce(add_months(next_month, -1), (SELECT max(month) FROM m)), INTERVAL 1 MONTH)) AS month FROM u)
        SELECT student_id, last_day(month) AS month_end, balance FROM e""")


def reconcile_student_accounts(t: Tables) -> DataFrame:
    """Every student's account rebuilt from course costs, refunds of withdrawals and payments, against the balance on file."""
    return query(t, """
        WITH r AS (SELECT g.student_id, sum(c.course_cost) AS charges,
                          sum(CASE WHEN g.withdraw_yn = 'Y' THEN floor(c.course_cost / 2, 2) ELSE 0 END) AS refunds
                   FROM {registration} g JOIN {course} c ON c.course_id = g.course_id GROUP BY g.student_id),
             p AS (SELECT student_id, sum(amount) AS paid FROM {payment} GROUP BY student_id),
             a AS (SELECT s.student_id, CAST(coalesce(r.charges, 0) AS DECIMAL(16,2)) AS charges,
                          CAST(coalesce(r.refunds, 0) AS DECIMAL(16,2)) AS refunds, CAST(coalesce(p.paid, 0) AS DECIMAL(16,2)) AS paid, s.balance_owing
                   FROM {student} s LEFT JOIN r ON r.student_id = s.student_id LEFT JOIN p ON p.student_id = s.student_id)
        SELECT student_id, charges, refunds, paid, CAST(charges - refunds - paid AS DECIMAL(18,2)) AS expected_balance, balance_owing,
               CAST(balance_owing - (charges - refunds - paid) AS DECIMAL(18,2)) AS difference FROM a""")


def cohort_retention(t: Tables) -> DataFrame:
    """How many students who started in a semester are enrolled in each semester from then on; withdrawals don't count."""
    return query(t, """
        WITH e AS (SELECT DISTINCT student_id, semester FROM {registration} WHERE coalesce(withdraw_yn, 'N') = 'N'),
             f AS (SELECT student_id, min(semester) AS cohort FROM e GROUP BY student_id),
             c AS (SELECT cohort, count(*) AS students FROM f GROUP BY cohort),
             n AS (SELECT f.cohort, e.semester, count(*) AS enrolled FROM e JOIN f ON f.student_id = e.student_id GROUP BY f.cohort, e.semester),
             a AS (SELECT *, (SELECT collect_set(semester) FROM e) AS semesters FROM c),
             g AS (SELECT cohort, students, explode(filter(semesters, s -> s >= cohort)) AS semester FROM a)
        SELECT g.cohort, g.semester, g.students, coalesce(n.enrolled, 0) AS enrolled, coalesce(n.enrolled, 0) / g.students AS retention
        FROM g LEFT JOIN n ON n.cohort = g.cohort AND n.semester = g.semester""")


def catalog_columns(t: Tables) -> DataFrame:
    """A data dictionary: every column of the loaded tables with its type and whether it must be filled."""
    columns = [(name, i, c.name, c.dataType.simpleString(), c.name in {*SCHOOL_RULES[name].key, *SCHOOL_RULES[name].required})
               for name in SCHOOL_TABLES for i, c in enumerate(t[name].schema, start=1)]
    return t["student"].sparkSession.createDataFrame(
        columns, "table_name string, position int, column_name string, data_type string, required boolean")
