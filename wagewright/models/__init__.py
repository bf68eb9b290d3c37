"""Models trained on job postings: pay estimates, skill premiums, skill tags and new skill terms."""
