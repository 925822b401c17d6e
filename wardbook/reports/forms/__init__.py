"""Reports that flatten submitted forms into typed rows and validate them."""
