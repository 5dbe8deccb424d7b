from haulsight.cli import main

main()
