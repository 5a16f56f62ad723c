SELECT * FROM visit_weekdays
