-- The countries that the warehouse keeps.
SELECT * FROM (VALUES
    ('US', 'United States', 'North America'), ('CA', 'Canada', 'North America'), ('MX', 'Mexico', 'North America'),
    ('BR', 'Brazil', 'South America'), ('AR', 'Argentina', 'South America'), ('CL', 'Chile', 'South America'),
    ('UK', 'United Kingdom', 'Europe'), ('GM', 'Germany', 'Europe'), ('FR', 'France', 'Europe'),
    ('IT', 'Italy', 'Europe'), ('SP', 'Spain', 'Europe'), ('SW', 'Sweden', 'Europe'), ('NO', 'Norway', 'Europe'),
    ('SF', 'South Africa', 'Africa'), ('NI', 'Nigeria', 'Africa'), ('EG', 'Egypt', 'Africa'),
    ('KE', 'Kenya', 'Africa'), ('MO', 'Morocco', 'Africa'),
    ('IN', 'India', 'Asia'), ('CH', 'China', 'Asia'), ('JA', 'Japan', 'Asia'), ('SG', 'Singapore', 'Asia'),
    ('SA', 'Saudi Arabia', 'Asia'), ('TU', 'Turkey', 'Asia'),
    ('AS', 'Australia', 'Oceania'), ('NZ', 'New Zealand', 'Oceania')
) AS countries(country_code, country_name, continent)
