SELECT * FROM trimmed_apartment_attributes
