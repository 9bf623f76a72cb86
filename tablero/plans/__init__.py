"""Domain reports and jobs: rentals, budgets, university, shop, cars and countries."""
