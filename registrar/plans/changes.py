"""Entry points for table changes, bulk request jobs and rules; each returns the job's report."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from registrar.school import changes as C
from registrar.school import enrolment as E
from registrar.school import load as L
from registrar.school import rules as X
from registrar.school import workflows as W
from registrar.school.load import loaded_tables
from registrar.sources.tables import read_school, read_table, read_tables


def _t(spark: SparkSession, path: str) -> Mapping[str, DataFrame]:
    return loaded_tables(spark, path)


def _with_requests(spark: SparkSession, path: str) -> Mapping[str, DataFrame]:
    return ChainMap({"student_requests": read_table(spark, path, "student_requests")}, loaded_tables(spark, path))


def _with_forms(spark: SparkSession, path: str) -> Mapping[str, DataFrame]:
    return ChainMap(read_tables(spark, path, ("new_courses", "enrolment_forms")), loaded_tables(spark, path))


def reprice_courses(spark: SparkSession, path: str) -> DataFrame:
    return C.reprice_courses(_t(spark, path)).report


def rename_city(spark: SparkSession, path: str) -> DataFrame:
    return C.rename_city(_t(spark, path)).report


def rename_courses_through_grades(spark: SparkSession, path: str) -> DataFrame:
    return C.rename_courses_through_grades(_t(spark, path)).report


def remove_inactive_clubs(spark: SparkSession, path: str) -> DataFrame:
    return C.remove_inactive_clubs(_t(spark, path)).report


def hire_into_open_position(spark: SparkSession, path: str) -> DataFrame:
    return C.hire_into_open_position(_t(spark, path)).report


def backfill_balance_owing(spark: SparkSession, path: str) -> DataFrame:
    return C.backfill_balance_owing(_t(spark, path)).report


def registration_dedupe(spark: SparkSession, path: str) -> DataFrame:
    return C.registration_dedupe(read_table(spark, path, "registration"))


def registration_change_images(spark: SparkSession, path: str) -> DataFrame:
    return C.registration_change_images(read_table(spark, path, "registration"), _t(spark, path)["registration"])


def archive_grades(spark: SparkSession, path: str) -> DataFrame:
    return C.archive_grades(_t(spark, path)).report


def archive_payments(spark: SparkSession, path: str) -> DataFrame:
    return C.archive_payments(_t(spark, path)).report


def assign_payment_ids(spark: SparkSession, path: str) -> DataFrame:
    return C.assign_payment_ids(read_table(spark, path, "student_requests"), read_table(spark, path, "payment"))


def adjust_course_marks(spark: SparkSession, path: str) -> DataFrame:
    return C.adjust_course_marks(_t(spark, path)).report


def erase_student(spark: SparkSession, path: str) -> DataFrame:
    return C.erase_student(_t(spark, path)).report


def add_clubs(spark: SparkSession, path: str) -> DataFrame:
    return C.add_clubs(_t(spark, path)).report


def add_positions(spark: SparkSession, path: str) -> DataFrame:
    return C.add_positions(_t(spark, path)).report


def clear_club(spark: SparkSession, path: str) -> DataFrame:
    return C.clear_club(_t(spark, path)).report


def dissolve_club(spark: SparkSession, path: str) -> DataFrame:
    return C.dissolve_club(_t(spark, path)).report


def register_students(spark: SparkSession, path: str) -> DataFrame:
    return W.register_students(_with_requests(spark, path)).report


def post_payments(spark: SparkSession, path: str) -> DataFrame:
    return W.post_payments(_with_requests(spark, path)).report


def withdraw_registrations(spark: SparkSession, path: str) -> DataFrame:
    return W.withdraw_registrations(_with_requests(spark, path)).report


def transfer_registrations(spark: SparkSession, path: str) -> DataFrame:
    return W.transfer_registrations(_with_requests(spark, path)).report


def change_addresses(spark: SparkSession, path: str) -> DataFrame:
    return W.change_addresses(_with_requests(spark, path)).report


def correct_names(spark: SparkSession, path: str) -> DataFrame:
    return W.correct_names(_with_requests(spark, path)).report


def leave_clubs(spark: SparkSession, path: str) -> DataFrame:
    return W.leave_clubs(_with_requests(spark, path)).report


def update_payments(spark: SparkSession, path: str) -> DataFrame:
    return W.update_payments(_with_requests(spark, path)).report


def delete_payments(spark: SparkSession, path: str) -> DataFrame:
    return W.delete_payments(_with_requests(spark, path)).report


def process_student_requests(spark: SparkSession, path: str) -> DataFrame:
    return W.process_student_requests(_with_requests(spark, path))


def rule_max_memberships(spark: SparkSession, path: str) -> DataFrame:
    return X.max_memberships(_t(spark, path))


def rule_credit_hold(spark: SparkSession, path: str) -> DataFrame:
    return X.credit_hold(_with_requests(spark, path))


def rule_changed_keys_valid(spark: SparkSession, path: str) -> DataFrame:
    return X.changed_keys_valid(_with_requests(spark, path))


def rule_class_capacity(spark: SparkSession, path: str) -> DataFrame:
    return X.class_capacity(_with_requests(spark, path))


def rule_waitlist_overflow(spark: SparkSession, path: str) -> DataFrame:
    return X.waitlist_overflow(_with_requests(spark, path))


def rule_waitlist_promote(spark: SparkSession, path: str) -> DataFrame:
    t = _with_requests(spark, path)
    after = W.withdraw_registrations(t).tables["registration"]
    return X.waitlist_promote(after, t["course"], X.waitlist_overflow(t)).report


def rule_teaching_load(spark: SparkSession, path: str) -> DataFrame:
    return X.teaching_load(_t(spark, path))


def rule_audit_balance(spark: SparkSession, path: str) -> DataFrame:
    return X.audit_balance(read_table(spark, path, "balance_changes"))


def rule_reject_batch(spark: SparkSession, path: str) -> DataFrame:
    return X.reject_batch(_with_requests(spark, path)).report


def add_courses(spark: SparkSession, path: str) -> DataFrame:
    return E.add_courses(_with_forms(spark, path)).report


def admit_new_students(spark: SparkSession, path: str) -> DataFrame:
    return E.admit_new_students(read_tables(spark, path, ("student", "enrolment_forms"))).report


def enrol_by_course_name(spark: SparkSession, path: str) -> DataFrame:
    return E.enrol_by_course_name(_with_forms(spark, path), read_table(spark, path, "student")).report


def registration_add_column(spark: SparkSession, path: str) -> DataFrame:
    return C.add_grade_letter(_t(spark, path)).report


def close_school_years(spark: SparkSession, path: str) -> DataFrame:
    return C.close_school_years(_t(spark, path)).report


def delete_records(spark: SparkSession, path: str) -> DataFrame:
    return C.delete_records(_t(spark, path)).report


def load_registrations_unchecked(spark: SparkSession, path: str) -> DataFrame:
    return L.load_registrations_unchecked(read_school(spark, path), _t(spark, path)).report
