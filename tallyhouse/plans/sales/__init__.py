"""Named queries over sales, employees and regions."""
