SELECT * FROM visit_months
