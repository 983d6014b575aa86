"""Generic DataFrame operators that contain no business logic and stay parallel under key skew."""
