"""Jobs: functions of ``(spark, data_dir)`` that read the service's tables and run one query each.

Each job reads the tables from ``data_dir``, runs the operators and returns a
lazy DataFrame.  Jobs that must write results or keep state between runs do so
under ``logsift.session.shared_root`` and return a DataFrame over what they wrote.
"""
