from firmsift.cli import main

main()
