"""Transform raw JSON records into typed, classified and validated vacancies."""
