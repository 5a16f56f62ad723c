SELECT * FROM business_folder
