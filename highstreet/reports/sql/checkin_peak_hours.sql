SELECT * FROM visit_peak_hours
