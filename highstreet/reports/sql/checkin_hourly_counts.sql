SELECT * FROM visit_hours
