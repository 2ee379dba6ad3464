SELECT ord, pattern, customers FROM viewing_patterns
