"""Entry points for reports, views and checks over the student-records tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from registrar.school import reports as R
from registrar.school import validation as V
from registrar.school.load import load_summary, loaded_tables
from registrar.school.rooms import load_room_lists as rooms_of_lists
from registrar.sources.tables import read_school, read_table


def _t(spark: SparkSession, path: str) -> Mapping[str, DataFrame]:
    return loaded_tables(spark, path)


def load_school_records(spark: SparkSession, path: str) -> DataFrame:
    """Per-table counts of rows read, loaded and quarantined, from the session's checkpointed load."""
    return load_summary(read_school(spark, path), loaded_tables(spark, path))


def validate_school_records(spark: SparkSession, path: str) -> DataFrame:
    return V.validate_school_records(read_school(spark, path))


def check_required_fields(spark: SparkSession, path: str) -> DataFrame:
    return V.check_required_fields(read_school(spark, path))


def check_text_lengths(spark: SparkSession, path: str) -> DataFrame:
    return V.check_text_lengths(read_school(spark, path))


def check_primary_keys(spark: SparkSession, path: str) -> DataFrame:
    return V.check_primary_keys(read_school(spark, path))


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return V.check_foreign_keys(read_school(spark, path))


def check_domains(spark: SparkSession, path: str) -> DataFrame:
    return V.check_domains(read_school(spark, path))


def check_patterns(spark: SparkSession, path: str) -> DataFrame:
    return V.check_patterns(read_school(spark, path))


def check_cross_column(spark: SparkSession, path: str) -> DataFrame:
    return V.check_cross_column(read_school(spark, path))


def check_temporal(spark: SparkSession, path: str) -> DataFrame:
    return V.check_temporal(read_school(spark, path))


def course_mark_summary(spark: SparkSession, path: str) -> DataFrame:
    return R.course_mark_summary(_t(spark, path))


def payment_summary(spark: SparkSession, path: str) -> DataFrame:
    return R.payment_summary(_t(spark, path))


def payment_totals_by_type(spark: SparkSession, path: str) -> DataFrame:
    return R.payment_totals_by_type(_t(spark, path))


def payments_by_type_name(spark: SparkSession, path: str) -> DataFrame:
    return R.payments_by_type_name(_t(spark, path))


def top_average_students(spark: SparkSession, path: str) -> DataFrame:
    return R.top_average_students(_t(spark, path))


def largest_class_per_semester(spark: SparkSession, path: str) -> DataFrame:
    return R.largest_class_per_semester(_t(spark, path))


def most_affordable_courses(spark: SparkSession, path: str) -> DataFrame:
    return R.most_affordable_courses(_t(spark, path))


def students_never_paid(spark: SparkSession, path: str) -> DataFrame:
    return R.students_never_paid(_t(spark, path))


def staff_never_taught(spark: SparkSession, path: str) -> DataFrame:
    return R.staff_never_taught(_t(spark, path))


def staff_not_in_teaching_list(spark: SparkSession, path: str) -> DataFrame:
    return R.staff_not_in_teaching_list(_t(spark, path))


def marks_of_city_students(spark: SparkSession, path: str) -> DataFrame:
    return R.marks_of_city_students(_t(spark, path))


def birthdays_this_month(spark: SparkSession, path: str) -> DataFrame:
    return R.birthdays_this_month(_t(spark, path))


def staff_days_employed(spark: SparkSession, path: str) -> DataFrame:
    return R.staff_days_employed(_t(spark, path))


def students_by_birth_month(spark: SparkSession, path: str) -> DataFrame:
    return R.students_by_birth_month(_t(spark, path))


def payments_by_week(spark: SparkSession, path: str) -> DataFrame:
    return R.payments_by_week(_t(spark, path))


def name_patterns(spark: SparkSession, path: str) -> DataFrame:
    return R.name_patterns(_t(spark, path))


def course_offerings(spark: SparkSession, path: str) -> DataFrame:
    return R.course_offerings(_t(spark, path))


def approx_students_per_course(spark: SparkSession, path: str) -> DataFrame:
    return R.approx_students_per_course(_t(spark, path))


def approx_mark_quartiles(spark: SparkSession, path: str) -> DataFrame:
    return R.approx_mark_quartiles(_t(spark, path))


def club_sizes(spark: SparkSession, path: str) -> DataFrame:
    return R.club_sizes(_t(spark, path))


def position_staff_counts(spark: SparkSession, path: str) -> DataFrame:
    return R.position_staff_counts(_t(spark, path))


def second_year_teaching_by_position(spark: SparkSession, path: str) -> DataFrame:
    return R.second_year_teaching_by_position(_t(spark, path))


def report_honor_courses(spark: SparkSession, path: str) -> DataFrame:
    return R.report_honor_courses(_t(spark, path))


def report_honor_courses_term(spark: SparkSession, path: str) -> DataFrame:
    return R.report_honor_courses_term(_t(spark, path))


def report_course_calendar(spark: SparkSession, path: str) -> DataFrame:
    return R.report_course_calendar(_t(spark, path))


def report_not_in_course(spark: SparkSession, path: str) -> DataFrame:
    return R.report_not_in_course(_t(spark, path))


def report_low_enrolment(spark: SparkSession, path: str) -> DataFrame:
    return R.report_low_enrolment(_t(spark, path))


def report_provinces(spark: SparkSession, path: str) -> DataFrame:
    return R.report_provinces(_t(spark, path))


def report_payment_types_used(spark: SparkSession, path: str) -> DataFrame:
    return R.report_payment_types_used(_t(spark, path))


def report_find_clubs(spark: SparkSession, path: str) -> DataFrame:
    return R.report_find_clubs(_t(spark, path))


def report_staff_positions(spark: SparkSession, path: str) -> DataFrame:
    return R.report_staff_positions(_t(spark, path))


def report_student_marks(spark: SparkSession, path: str) -> DataFrame:
    return R.report_student_marks(_t(spark, path))


def report_class_list(spark: SparkSession, path: str) -> DataFrame:
    return R.report_class_list(_t(spark, path))


def report_debtors(spark: SparkSession, path: str) -> DataFrame:
    return R.report_debtors(_t(spark, path))


def report_marks_in_range(spark: SparkSession, path: str) -> DataFrame:
    return R.report_marks_in_range(_t(spark, path))


def report_course_instructors(spark: SparkSession, path: str) -> DataFrame:
    return R.report_course_instructors(_t(spark, path))


def report_students_by_surname(spark: SparkSession, path: str) -> DataFrame:
    return R.report_students_by_surname(_t(spark, path))


def report_find_course(spark: SparkSession, path: str) -> DataFrame:
    return R.report_find_course(_t(spark, path))


def report_top_payment_types(spark: SparkSession, path: str) -> DataFrame:
    return R.report_top_payment_types(_t(spark, path))


def report_staff_by_position(spark: SparkSession, path: str) -> DataFrame:
    return R.report_staff_by_position(_t(spark, path))


def report_staff_by_course(spark: SparkSession, path: str) -> DataFrame:
    return R.report_staff_by_course(_t(spark, path))


def report_club_members(spark: SparkSession, path: str) -> DataFrame:
    return R.report_club_members(_t(spark, path))


def report_active_members(spark: SparkSession, path: str) -> DataFrame:
    return R.report_active_members(_t(spark, path))


def report_students_without_clubs(spark: SparkSession, path: str) -> DataFrame:
    return R.report_students_without_clubs(_t(spark, path))


def report_lookup_student(spark: SparkSession, path: str) -> DataFrame:
    return R.report_lookup_student(_t(spark, path))


def report_reconcile_counts(spark: SparkSession, path: str) -> DataFrame:
    return R.report_reconcile_counts(_t(spark, path))


def view_staff_list(spark: SparkSession, path: str) -> DataFrame:
    return R.view_staff_list(_t(spark, path))


def view_staff_confidential(spark: SparkSession, path: str) -> DataFrame:
    return R.view_staff_confidential(_t(spark, path))


def view_staff_experience(spark: SparkSession, path: str) -> DataFrame:
    return R.view_staff_experience(_t(spark, path))


def view_student_grades(spark: SparkSession, path: str) -> DataFrame:
    return R.view_student_grades(_t(spark, path))


def view_roll_call(spark: SparkSession, path: str) -> DataFrame:
    return R.view_roll_call(_t(spark, path))


def births_and_hires_in_month(spark: SparkSession, path: str) -> DataFrame:
    return R.births_and_hires_in_month(_t(spark, path))


def actual_vs_planned_enrolment(spark: SparkSession, path: str) -> DataFrame:
    return R.actual_vs_planned_enrolment(_t(spark, path))


def student_average_marks(spark: SparkSession, path: str) -> DataFrame:
    return R.student_average_marks(_t(spark, path))


def staff_initials(spark: SparkSession, path: str) -> DataFrame:
    return R.staff_initials(_t(spark, path))


def staff_course_listing(spark: SparkSession, path: str) -> DataFrame:
    return R.staff_course_listing(_t(spark, path), skip=100)


def payment_not_backdated(spark: SparkSession, path: str) -> DataFrame:
    return V.payment_not_backdated(read_school(spark, path))


def mark_without_completion(spark: SparkSession, path: str) -> DataFrame:
    return V.mark_without_completion(read_school(spark, path))


def student_name_forms(spark: SparkSession, path: str) -> DataFrame:
    return R.student_name_forms(_t(spark, path))


def daily_payments(spark: SparkSession, path: str) -> DataFrame:
    return R.daily_payments(_t(spark, path))


def student_transcripts(spark: SparkSession, path: str) -> DataFrame:
    return R.student_transcripts(_t(spark, path))


def month_end_balances(spark: SparkSession, path: str) -> DataFrame:
    return R.month_end_balances(read_table(spark, path, "balance_changes"))


def reconcile_student_accounts(spark: SparkSession, path: str) -> DataFrame:
    return R.reconcile_student_accounts(_t(spark, path))


def cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    return R.cohort_retention(_t(spark, path))


def load_room_lists(spark: SparkSession, path: str) -> DataFrame:
    return rooms_of_lists(read_table(spark, path, "room_lists")).report


def catalog_columns(spark: SparkSession, path: str) -> DataFrame:
    return R.catalog_columns(_t(spark, path))
