"""Business questions, reports and data quality checks over the raw tables.

Unless a function documents otherwise, rows are not deduplicated, strings are compared exactly, null labels form their
own group and null join keys never match.
"""
